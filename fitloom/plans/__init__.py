"""End-to-end batch jobs. Each takes ``(spark, data_dir)`` and options, and returns a DataFrame.

Jobs that write output take a ``results_dir``, which defaults to a new subfolder of the shared
folder. Jobs that load saved models take ``models``, which defaults to the dataset's ``model_tensors``.
"""
