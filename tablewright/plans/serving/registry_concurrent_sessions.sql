-- Each name's valid requests and the last of them, however they were batched.
WITH changes AS (
    SELECT * REPLACE (if(request_kind = 'save', coalesce(new_name, model_name), model_name) AS model_name),
           request_kind = 'save' AS is_save
    FROM registry_requests
    WHERE request_kind = 'delete' OR (
        request_kind = 'save' AND model_type IN ('predict', 'classify') AND list_of_features IS NOT NULL
        AND target_column IS NOT NULL AND data_source IS NOT NULL AND unique_id_column IS NOT NULL
    )
)
SELECT model_name,
       count(*) FILTER (is_save) OVER (PARTITION BY model_name) AS n_saves,
       count(*) FILTER (NOT is_save) OVER (PARTITION BY model_name) AS n_deletes,
       request_id, is_save AS is_registered,
       if(is_save, model_type, NULL) AS model_type, if(is_save, target_column, NULL) AS target_column, 12 AS n_commits
FROM changes
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY requested_at DESC, request_id DESC) = 1
