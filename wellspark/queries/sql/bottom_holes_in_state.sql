SELECT * FROM bottom_holes WHERE state_name ILIKE '%ak%'
