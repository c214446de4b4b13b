SELECT seq, side, "partition", "offset", key, fk, value FROM history
