{cb_labels}
