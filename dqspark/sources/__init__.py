"""Raw feed sources (staged tables, headered CSV) and the output store."""
