SELECT src_ord, who, email FROM claimed
