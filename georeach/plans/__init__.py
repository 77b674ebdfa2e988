"""Query plans: each function takes (spark, folder of input tables) and returns a DataFrame."""
