"""Text preprocessing for LLM training: filtering, deduplication, decontamination, packing and search."""

from epilake.session import register_modules_by_value

register_modules_by_value(__name__)
