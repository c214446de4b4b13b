SELECT key, fk, left_value, right_value, result FROM snapshot
