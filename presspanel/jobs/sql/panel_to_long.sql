{long}
