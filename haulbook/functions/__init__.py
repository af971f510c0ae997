"""Column expressions implementing the business conventions for time, money and text, without UDFs."""
