"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. All its operators follow these rules:

* IDs are treated as unique keys. Rows with a null ID are dropped, and rows with the same ID are
  deduplicated by keeping the one whose content sorts highest.
* Null text is treated as an empty string, and input text is never truncated.
* Columns that an operator does not explicitly use are ignored, regardless of their names.
* Empty input produces empty output.
"""

from stafftally.files import register_module_by_value

register_module_by_value(__name__)
