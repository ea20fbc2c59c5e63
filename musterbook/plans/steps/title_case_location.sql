SELECT src_ord, roster_location AS location FROM shifts LEFT JOIN titled USING (location)
