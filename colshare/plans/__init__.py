"""Jobs: each reads its input tables from a folder, runs operators, writes per-party
outputs or reports, and returns its result as a DataFrame."""
