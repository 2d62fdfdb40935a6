{cb_variables}
