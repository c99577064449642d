"""Jobs that prepare a text corpus for training language models.

Nothing outside this subpackage imports it.
"""
