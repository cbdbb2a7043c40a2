SELECT scope AS context, * EXCLUDE (scope, snapshot_date) FROM scope_rfm WHERE scope IN ('retail', 'grocery')
