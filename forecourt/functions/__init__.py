"""Column expressions for car descriptions, money, phone numbers and string casting."""
