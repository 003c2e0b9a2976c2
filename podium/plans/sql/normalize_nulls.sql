SELECT source_file, row_no, numSp, nomSp, prenomSp, pays, categorieSp, dateNaisSp, numEq FROM a_clean
