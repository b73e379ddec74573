"""Readers for the archive tables, FITS bytes, text catalogs and files on storage; table writers."""
