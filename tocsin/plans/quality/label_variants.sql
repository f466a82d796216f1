WITH {{label_families}}
SELECT * FROM label_families
