-- The entries left after all valid requests, applied in order.
WITH changes AS (
    SELECT * REPLACE (if(request_kind = 'save', coalesce(new_name, model_name), model_name) AS model_name)
    FROM registry_requests
    WHERE request_kind = 'delete' OR (
        request_kind = 'save' AND model_type IN ('predict', 'classify') AND list_of_features IS NOT NULL
        AND target_column IS NOT NULL AND data_source IS NOT NULL AND unique_id_column IS NOT NULL
    )
)
SELECT model_name, request_id, model_type, list_of_features, target_column, rmse, percent_error, accuracy, prec,
       data_source, unique_id_column
FROM changes
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY requested_at DESC, request_id DESC) = 1 AND request_kind = 'save'
