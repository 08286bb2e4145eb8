"""DataFrame -> DataFrame operators of the demand pipeline and its reports."""
