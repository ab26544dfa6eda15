SELECT * REPLACE ({{whole_number plant}} AS plant) FROM plants
