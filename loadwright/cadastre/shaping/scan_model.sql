SELECT * FROM reading_mirror
