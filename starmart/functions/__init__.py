"""Column rules: typing, cleansing and banding of staged text."""
