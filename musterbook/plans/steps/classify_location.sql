SELECT src_ord, task, location FROM claimed
