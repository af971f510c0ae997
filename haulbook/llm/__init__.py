"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and packing.

The operators take and return DataFrames. Each input row is one document, even if its id is null or
duplicated. Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
The array routines that run inside tasks are in `kernels`.
"""
