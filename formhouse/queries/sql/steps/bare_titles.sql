SELECT DISTINCT title, title AS base
FROM input_rows
