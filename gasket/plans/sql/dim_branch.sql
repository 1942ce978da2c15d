SELECT branchid, branchname, branchmanager FROM branches
