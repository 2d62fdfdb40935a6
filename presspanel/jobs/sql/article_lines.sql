{lines}
