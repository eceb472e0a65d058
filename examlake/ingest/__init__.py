"""Build the model tables from a raw release or a flat export, and denormalise them again."""
