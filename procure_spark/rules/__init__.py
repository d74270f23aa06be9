"""Source table constraints that Parquet does not enforce: types, keys, ids and timestamps."""
