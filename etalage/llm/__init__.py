"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Text offsets are zero-based code point
indices, and end offsets are exclusive.
"""
