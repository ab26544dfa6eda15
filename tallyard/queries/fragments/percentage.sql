round_even((:value) * 100 * 100, 0) / 100
