{texts}
