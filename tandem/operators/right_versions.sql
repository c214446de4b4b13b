SELECT fk, version, value, seq AS from_seq, next_seq AS to_seq FROM right_history
