{metadata}
