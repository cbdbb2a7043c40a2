SELECT scope AS context, * EXCLUDE (scope) FROM scope_trends WHERE scope IN ('retail', 'grocery')
