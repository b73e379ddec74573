"""Column expressions: header numbers, band letters, sample hashes, text fields, pixel to sky."""
