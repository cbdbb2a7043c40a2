SELECT * EXCLUDE (country) FROM window_features WHERE window_id > 0
