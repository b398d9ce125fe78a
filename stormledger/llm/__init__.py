"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Every operator takes documents with an integer ``doc_id`` and a ``text`` column. Extra columns are
allowed under any name: reports omit them, and filters pass them through unchanged.
Null text is treated as an empty string, and empty input produces an empty result.
"""

from stormledger.session import register_module_by_value

register_module_by_value(__name__)
