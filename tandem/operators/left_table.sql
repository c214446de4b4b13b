SELECT key, fk, value, versions FROM left_state
