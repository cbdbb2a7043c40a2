SELECT * FROM trial_curves WHERE model_name LIKE 'score%'
