"""Training-data operators: scoring, filtering, near duplicates, decontamination, formatting and packing of text."""
