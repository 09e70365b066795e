SELECT * FROM reading_flags
