"""Jobs of the retail layered flow, each a function of (spark, data folder) returning a DataFrame."""
