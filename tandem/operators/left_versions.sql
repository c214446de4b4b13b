SELECT key, fk, value, seq AS from_seq, next_seq AS to_seq FROM left_history
