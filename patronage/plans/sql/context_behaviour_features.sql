SELECT scope AS context, * EXCLUDE (scope) FROM scope_behaviour WHERE scope IN ('retail', 'grocery')
