{repaired}
