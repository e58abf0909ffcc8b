"""DataFrame -> DataFrame operators of the wide-table job and its reports."""
