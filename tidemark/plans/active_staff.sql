-- Staff records with active = 1.
SELECT * FROM staff WHERE active = 1
