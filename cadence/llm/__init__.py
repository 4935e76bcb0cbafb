"""Text preparation for language-model training: filters, near-duplicates, decontamination, packing, search."""
