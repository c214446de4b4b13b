SELECT fk, value, versions FROM right_state
