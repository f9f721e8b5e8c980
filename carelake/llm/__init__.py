"""Operators for preparing language-model training data, and their queries over a table folder.

Import them from their modules, for instance ``carelake.llm.near_dedup``. Nothing else in carelake
depends on this subpackage.
"""
