"""Column expressions for parsing raw values and for shared money and date arithmetic."""
