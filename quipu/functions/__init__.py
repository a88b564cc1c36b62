"""Column functions: prices, totals and taxes, repeatable draws keyed on ids,
and applying a user's Python function."""
