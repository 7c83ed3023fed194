"""Operators for building language-model training data, and the queries that apply them to whole tables.

Every operator takes and returns DataFrames. Python code runs inside tasks on
Arrow batches; Spark partitions, shuffles and aggregates the work. Tables that
several later steps read are written once to the cluster's shared folder.
"""
