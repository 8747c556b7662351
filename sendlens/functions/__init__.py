"""Column builders: classification rules, exact rates and display formatting."""
