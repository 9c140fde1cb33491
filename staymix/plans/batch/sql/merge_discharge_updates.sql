SELECT * EXCLUDE (days, died) FROM merged_stay
