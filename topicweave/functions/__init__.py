"""Column expressions for payload text, deterministic random values and UTC timestamps."""
