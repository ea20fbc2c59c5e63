SELECT shift_ord, slot_no, src_ord AS signup_ord, 'Harvest Games' AS event, task, who, hours
FROM claimed WHERE seated
UNION ALL BY NAME
SELECT shift_ord, slot_no, task, website_updated FROM roster WHERE NOT filled
