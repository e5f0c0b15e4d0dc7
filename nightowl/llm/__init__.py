"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``jobs`` applies them to the tables of a folder.
"""
