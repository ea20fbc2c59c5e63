SELECT src_ord, event, task, who FROM logged
