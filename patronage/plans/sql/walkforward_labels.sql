SELECT * FROM window_labels WHERE window_id > 0
