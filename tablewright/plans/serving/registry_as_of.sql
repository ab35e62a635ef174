-- Every request with the last valid change of its name before it, if that was a save.
WITH requests AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           coalesce(request_kind = 'delete' OR (
               request_kind = 'save' AND model_type IN ('predict', 'classify') AND list_of_features IS NOT NULL
               AND target_column IS NOT NULL AND data_source IS NOT NULL AND unique_id_column IS NOT NULL
           ), false) AS is_valid
    FROM registry_requests
), changes AS (
    SELECT if(request_kind = 'save', coalesce(new_name, model_name), model_name) AS stored_under, turn AS changed_in,
           if(request_kind = 'save', request_id, NULL) AS entry_request_id,
           if(request_kind = 'save', target_column, NULL) AS entry_target_column
    FROM requests WHERE is_valid
)
SELECT request_id, requested_at, model_name, entry_request_id, entry_target_column,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN request_kind = 'delete' THEN if(entry_request_id IS NULL, 'nothing_to_delete', 'deleted')
            WHEN new_name <> model_name THEN 'renamed'
            ELSE if(entry_request_id IS NULL, 'created', 'replaced') END AS outcome,
       outcome = 'replaced' AND target_column <> entry_target_column AS changes_target
FROM requests ASOF LEFT JOIN changes ON model_name = stored_under AND turn > changed_in
