SELECT * EXCLUDE (is_sound) FROM file_records WHERE is_sound
