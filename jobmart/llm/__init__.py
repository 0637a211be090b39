"""Operations for preparing language-model training data with Spark.

Each module holds one operation as ``DataFrame -> DataFrame`` functions;
``queries`` applies them, with the settings meant for production, to the
tables of a source folder.
"""
