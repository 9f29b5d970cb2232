"""Text corpus preprocessing for language-model training.

Operators select only the columns they need, so extra input columns never collide with internal ones.
"""

from tilth.session import register_pickle_by_value

register_pickle_by_value(__name__)
