SELECT * FROM pur_lines
