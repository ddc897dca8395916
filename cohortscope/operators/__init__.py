"""DataFrame -> DataFrame operators of the class log and its reports."""
